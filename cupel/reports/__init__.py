"""Published gold reports on risk and sales, with their histories, breakdowns and low-cost approximations."""
