"""The ad performance mart for two ad networks, with the reports and audits built on it."""
