"""Revenue stagnation detection and driver analysis."""
