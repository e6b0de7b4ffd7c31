"""Numpy and Arrow steps that run inside tasks, on pieces whose size the operator has bounded."""
