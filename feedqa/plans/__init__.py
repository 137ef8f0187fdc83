"""Rule configs, the dataset-form and column-form suites, and the validation report."""
