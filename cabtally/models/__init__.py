"""Models trained on silver trips. Predictive models report their error against a baseline."""
