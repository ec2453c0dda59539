"""DataFrame operators of the box-score, model, monitoring and report jobs."""
