"""Written intermediate tables and connected components, as the corpus operators use them."""

from shelfwise.operators.components import components
from shelfwise.session import pinned

__all__ = ["components", "pinned"]
