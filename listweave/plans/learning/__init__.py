"""Models and statistics built from the lists, screening requests and analyst verdicts."""
