"""End-to-end batch jobs that chain operators and write tables. Each can be safely interrupted and rerun."""
