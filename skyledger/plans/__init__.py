"""DataFrame patterns that keep jobs parallel under key skew and recoverable after executor loss."""
