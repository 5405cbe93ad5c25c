"""Report plans: each is a function from the table bundle to a lazy DataFrame."""
