"""MLlib models trained on the output of other jobs. Each model is saved before it is used."""
