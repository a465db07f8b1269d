"""Fraud review datasets: address profiles, rule-based fraud signals and a stratified sample."""
