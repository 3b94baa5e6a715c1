"""Structured Streaming pieces: event-time windows, multi-sink delivery, runners."""
from flowlake.streaming.windows import window_averages, with_watermark

__all__ = [ "window_averages",
           "with_watermark"]
