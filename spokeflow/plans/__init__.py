"""Jobs that chain operators to read and write tables under a data root directory."""
