"""Analysis of the trial that compares the incentive arms."""
