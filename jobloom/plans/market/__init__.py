"""Job market analytics derived from the posting feed."""
