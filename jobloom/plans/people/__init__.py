"""User-submitted data: preference surveys and uploaded documents."""
