"""Inputs: table readers (batch and streaming), the queue stream source and
watched-folder file streams."""
