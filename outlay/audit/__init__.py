"""Compliance controls: split purchases, concentration, double billing and approvals."""
