-- Saved metrics as stored.
SELECT model, accuracy, precision, recall, f1, loss FROM saved_metrics
