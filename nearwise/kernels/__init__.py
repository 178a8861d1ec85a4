"""NumPy kernels that run within a single Spark task, on blocks whose size is bounded by ``nearwise.plans``."""
