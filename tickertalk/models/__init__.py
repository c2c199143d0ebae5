"""Models trained on the tables. Predictive models use a chronological train/test split."""
