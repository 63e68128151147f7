"""Film recommendation and playback-quality robustness studies on Apache Spark."""

__version__ = "0.1.0"
