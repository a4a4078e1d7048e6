"""Detect request floods, brute-force logins and scanners. Results contain hashed IP addresses."""
