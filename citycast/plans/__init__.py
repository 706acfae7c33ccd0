"""End-to-end daily loads composed from the operators."""
