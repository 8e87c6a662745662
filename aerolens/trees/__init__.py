"""Decision tree training, model selection, persistence, scoring and explanation."""
