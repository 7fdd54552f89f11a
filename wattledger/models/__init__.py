"""Models fitted across contracts. Training is distributed; only coefficients are collected."""
