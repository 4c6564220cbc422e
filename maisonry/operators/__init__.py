"""Domain-agnostic DataFrame operators. Each one returns exact results even under heavy key skew."""
