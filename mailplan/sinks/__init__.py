"""Where plans go: the history store, JSON record exports and a receiving service."""
