"""Jobs that apply each load mode to the user and consumer tables."""
