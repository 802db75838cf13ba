"""Individual steps of the batch job, exposed as queries so each can be inspected in isolation."""
