"""Matching of name variants that fall outside the edit distance threshold."""
