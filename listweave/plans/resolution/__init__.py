"""Entity resolution from candidate pairs: assignment, clustering and list consolidation."""
