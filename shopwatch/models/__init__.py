"""Models trained on the feeds: feature engineering, training, scoring and holdout evaluation."""
