SELECT * FROM $epoch_losses
