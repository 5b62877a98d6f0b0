"""Bot detection on the account master: preprocessing, tuning, evaluation and scoring."""
