"""Convergence checks for iterative solvers. Hitting the iteration limit is an error, never an approximate result."""

from __future__ import annotations


class NotConvergedError(RuntimeError):
    """Raised when a solver reaches its iteration limit before meeting its tolerance."""


def require_convergence(solver_name: str, iterations: int, max_iterations: int) -> None:
    """Raise `NotConvergedError` if a solver reached its iteration limit."""
    if iterations >= max_iterations:
        raise NotConvergedError(
            f"{solver_name} did not converge in {max_iterations} iterations"
        )
