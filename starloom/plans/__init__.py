"""Jobs of the bed-occupancy mart, composed from the operators."""
