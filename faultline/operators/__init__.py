"""DataFrame-to-DataFrame operators; each works the same on batch and streaming input."""
