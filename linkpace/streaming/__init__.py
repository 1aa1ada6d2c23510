"""Structured Streaming: the log replay producer, the consumer, and live tables updated from the topic."""
