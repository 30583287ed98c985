"""Domain-agnostic, skew-resistant DataFrame operators, designed so that no hot key can overload a task."""
