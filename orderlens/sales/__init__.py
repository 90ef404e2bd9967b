"""Revenue metrics computed from clean orders."""
