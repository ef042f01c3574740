"""End-to-end builds and the nightly jobs that run them."""
