"""Jobs that compare customer purchasing behavior with the visit schedule."""
