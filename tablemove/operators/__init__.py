"""DataFrame-level building blocks used by the jobs in ``tablemove.plans``."""
