"""Structured Streaming loaders that feed the vault as deliveries land."""

from vaultline.streaming.deliveries import DeliveryStream, stream_feed

__all__ = ["DeliveryStream", "stream_feed"]
