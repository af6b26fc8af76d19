"""DataFrame-to-DataFrame operators: summaries, dashboards, audits, sketches and models."""
