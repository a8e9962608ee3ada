"""Jobs that wire the operators to landed feeds and to the stored history."""
