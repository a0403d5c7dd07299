"""Output storage: scratch space on shared storage, and persistent tables (``table``)."""

from tillbook.storage.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    target_or_scratch,
)

__all__ = ["materialize", "scratch_folder", "scratch_scope", "target_or_scratch"]
