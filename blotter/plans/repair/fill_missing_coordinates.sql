SELECT * FROM $block_positions
