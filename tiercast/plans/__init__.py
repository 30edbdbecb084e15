"""End-to-end jobs that read inputs, run operators and models in sequence, and write outputs."""
