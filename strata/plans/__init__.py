"""Jobs that move data between the layers of the lake."""
