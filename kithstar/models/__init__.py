"""Models learned from friendships and reviews."""

# Use as a Spark estimator's iteration limit so that fitting stops only on the convergence tolerance.
UNBOUNDED_MAX_ITER = 2**31 - 1
