"""Model training, blending and explainability on Spark ML. Rows have a `features` array and a label `y`."""
