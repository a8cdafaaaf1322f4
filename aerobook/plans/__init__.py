"""Reports and analyses over a booking snapshot."""
