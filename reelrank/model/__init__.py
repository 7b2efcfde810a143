"""The collaborative-filtering model: training, scoring and model selection."""
