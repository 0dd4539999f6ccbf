"""End-to-end batch jobs that combine the operators."""
