"""DataFrame-to-DataFrame operators: samples, batching, payloads, models, metrics."""
