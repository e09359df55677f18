"""Jobs that correct the warehouse or propose corrections."""
