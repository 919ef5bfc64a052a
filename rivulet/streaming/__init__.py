"""Structured Streaming: run controls and stream sinks."""

from rivulet.streaming.runner import run, run_until_drained

__all__ = ["run", "run_until_drained"
           ]
