"""Customer profiles, loyalty tiers and households."""
