"""Reports maintained continuously over an arriving prediction log."""
