"""Models and analytic steps as pure DataFrame-to-DataFrame functions."""
