"""Solving one small equation per row inside the JVM, with neither a job per iteration nor a Python UDF."""

from collections.abc import Callable

BISECTION_STEPS = 60
MAX_NEWTON_STEPS = 100
NEWTON_TOLERANCE = 1e-13


def bisect(rising: Callable[[str], str], target: str, reach: float) -> str:
    """The ``x`` within ``reach`` of 0 at which the increasing function ``rising(x)`` equals ``target``."""
    halve = f"x + signum({target} - {rising('x')}) * {reach}D / shiftleft(1L, halving)"
    return f"aggregate(sequence(1, {BISECTION_STEPS}), 0D, (x, halving) -> {halve})"


def log_return_rate(flows: str) -> str:
    """The continuous rate at which positive flows, ``array<struct<period, amount>>``, are worth exactly 1.

    The logarithm of their worth is convex and falling in the rate. Newton's method starts at the highest rate
    at which some single flow is worth 1, so it climbs straight to the root and no term can overflow.
    """
    start = f"array_max(transform({flows}, flow -> ln(flow.amount) / flow.period))"
    worth = "flow.amount * exp(-state.rate * flow.period)"
    step = "ln(sums.worth) * sums.worth / sums.moment"
    improve = f"""aggregate(
        {flows},
        struct(0D AS worth, 0D AS moment),
        (sums, flow) -> struct(sums.worth + {worth} AS worth, sums.moment + flow.period * {worth} AS moment),
        sums -> struct(state.rate + {step} AS rate, abs({step}) < {NEWTON_TOLERANCE} AS settled))"""
    return f"""aggregate(
        sequence(1, {MAX_NEWTON_STEPS}),
        struct({start} AS rate, false AS settled),
        (state, attempt) -> IF(state.settled, state, {improve}),
        state -> IF(NOT state.settled, raise_error('a rate of return did not converge'), state.rate))"""
