"""Composed plans: fact build, data-quality audits, reports, customer analytics, daily load."""
