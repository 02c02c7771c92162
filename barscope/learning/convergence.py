"""Convergence check for iterative fits. A fit that does not reach its tolerance raises an error."""

from __future__ import annotations

GIVE_UP_AFTER = 10_000


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches the iteration limit without converging."""


def require_convergence(model_name: str, iterations: int) -> None:
    if iterations >= GIVE_UP_AFTER:
        raise NotConvergedError(
            f"{model_name} had not converged after {iterations} steps"
        )
